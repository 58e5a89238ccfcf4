-- Each song's five most frequent successors.
SELECT song_id,
       (row_number() OVER (PARTITION BY song_id ORDER BY n_transitions DESC, next_song_id))::INTEGER AS next_rank,
       next_song_id, n_transitions, n_transitions / sum(n_transitions) OVER (PARTITION BY song_id) AS probability
FROM ${transition_counts}
QUALIFY next_rank <= 5
