"""Jobs: batch jobs over a dataset folder, composed from sources, operators and sinks."""
