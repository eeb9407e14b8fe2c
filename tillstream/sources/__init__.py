"""Message and change data capture (CDC) sources, and the parsers that convert them to typed rows."""
