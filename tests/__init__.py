"""Tests of the library. Set TEST_DATA_DIR to the folder that holds the sample tables."""
