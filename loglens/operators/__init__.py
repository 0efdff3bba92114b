"""DataFrame -> DataFrame operators over parsed log records."""
