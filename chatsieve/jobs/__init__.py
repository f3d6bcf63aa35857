"""End-to-end jobs that process their inputs and write tables and reports to an output directory."""
