"""Jobs that write to a namespace. Each is safe to rerun after a successful or interrupted run."""
