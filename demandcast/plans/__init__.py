"""End-to-end batch jobs that validate inputs, chain operators and publish outputs."""
