"""Table maintenance: merges, repairs, compaction, publishing, sampling and erasure."""
