"""Table-agnostic, triggered streaming jobs that resume from their checkpoints."""
