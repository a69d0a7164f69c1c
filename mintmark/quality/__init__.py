"""Data quality tests for built relations, and audits of landed and excluded records."""
