"""Generic DataFrame operators, independent of the video, article and document domains."""
