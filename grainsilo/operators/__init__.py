"""DataFrame -> DataFrame operators over statistics tables."""
