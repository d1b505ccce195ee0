"""Raw table readers, landed JSON payload parsing and table writers."""
