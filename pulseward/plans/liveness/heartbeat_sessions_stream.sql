-- uses: beat_sessions
SELECT cluster_id, consumer_id, first_beat, last_beat, n_beats FROM beat_sessions
