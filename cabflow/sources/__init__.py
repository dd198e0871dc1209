"""Readers for the trip inputs: Parquet tables, gzip files stored as byte
slices, and the keyed message log (file transport or Kafka)."""
