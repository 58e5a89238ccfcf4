"""Music discovery jobs: play sequences, co-occurrence, similarity and nearest neighbours."""
