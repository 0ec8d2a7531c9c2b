"""Sources: topic records (landed folders or Kafka, batch or stream) with
re-delivery de-duplication and UTF-8 repair, and landed log files split into lines."""
