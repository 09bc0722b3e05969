"""Jobs that track registry changes across monthly dumps."""
