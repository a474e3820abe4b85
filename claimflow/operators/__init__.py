"""DataFrame operators of the transform, the checks and the batch lifecycle."""
