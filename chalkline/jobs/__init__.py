"""Jobs that read a source directory and write results and quarantined rows to an output directory."""
