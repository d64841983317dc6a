"""Jobs that read folders or tables and write their results. Each job publishes its output atomically."""
