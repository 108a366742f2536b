"""Individual sync steps, run in isolation over full tables to inspect their output."""
