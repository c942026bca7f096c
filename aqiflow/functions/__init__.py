"""Column expressions: payload decoding, time, fingerprints and AQI scales."""
