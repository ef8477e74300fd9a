"""End-to-end batch jobs. Each publishes its tables as a new version of an output folder."""
