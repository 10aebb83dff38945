-- Final state of the like stream: per viewer and post, first click time and distinct events.
SELECT viewer_id, post_id, min(liked_at) AS first_liked_at, count(DISTINCT event_id) AS n_likes
FROM like_events WHERE viewer_id IS NOT NULL AND post_id IS NOT NULL
GROUP BY viewer_id, post_id
