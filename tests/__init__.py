"""Library tests. TEST_DATA_DIR must point to the directory that contains sf0.01."""
