"""End-to-end batch jobs: each reads its inputs, runs operators, logs a report and writes its outputs."""
