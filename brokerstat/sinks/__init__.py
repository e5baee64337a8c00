"""Where reports go: the console, a Kafka topic, or a partitioned table."""
