"""Models fitted to the cleaned catalogue. Model size is independent of the number of movies."""
