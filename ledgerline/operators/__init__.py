"""Generic DataFrame operators used by the retail and clickstream jobs."""
