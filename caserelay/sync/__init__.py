"""The sync service: detect changes, queue, claim, enrich, deliver and record outcomes."""
