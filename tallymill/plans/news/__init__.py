"""Title and headline extraction from stored fetches of news listing pages."""
