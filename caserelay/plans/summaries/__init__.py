"""Case summaries, payloads and documents."""
