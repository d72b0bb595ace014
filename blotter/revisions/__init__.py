"""Change data capture (CDC) for the revision feed of report inserts, updates and deletes."""
