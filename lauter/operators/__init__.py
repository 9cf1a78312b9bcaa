"""Generic DataFrame operators, independent of the brewery domain and the storage layer."""
