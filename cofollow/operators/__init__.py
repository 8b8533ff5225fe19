"""DataFrame operators: edges, co-follower pairs, ranking, words and sketches."""
