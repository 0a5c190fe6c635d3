"""End-to-end batch jobs that read inputs, score them and publish the results."""
