"""Training pipeline stages and the workflows that orchestrate them through a run store."""
