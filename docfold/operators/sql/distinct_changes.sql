-- One row per change_seq (replays are identical rows).
SELECT DISTINCT change_seq, source, entity_id, op, updated_at, received_at FROM entity_changes
