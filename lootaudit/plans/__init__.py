"""Jobs that read a folder of game tables and run one analysis each."""
