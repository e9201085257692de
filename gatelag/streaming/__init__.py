"""Apply the batch transformations to file streams. Restarts neither lose nor duplicate rows."""
