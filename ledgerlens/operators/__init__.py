"""DataFrame -> DataFrame operators over story, staging, capture and mention tables."""
