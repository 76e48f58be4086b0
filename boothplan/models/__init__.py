"""Data models from raw tables to daily targets: staging, traffic, seasons, benchmarks and the fact table."""
