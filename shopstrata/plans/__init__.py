"""Jobs that read from input paths, apply the operators and write to output paths."""
