"""Models trained on a graph: edge lengths, travel times and distance embeddings."""
