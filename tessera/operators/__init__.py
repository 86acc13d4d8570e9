"""DataFrame -> DataFrame operators over document tables."""
