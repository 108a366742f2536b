"""Reports on the sync backlog and its causes."""
