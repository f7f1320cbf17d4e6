"""DataFrame-to-DataFrame operators: staging, enrichment, marts, sessions,
reports, quality checks, history, playlists, graphs, sketches and models."""
