"""Jobs that create, load and maintain a warehouse."""
