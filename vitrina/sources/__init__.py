"""Reading and writing: saved pages, saved listing files, the training-set
store, vacancy snapshots, JSON snapshots and report sheets."""
