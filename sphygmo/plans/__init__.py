"""Named queries: each takes a session and the folder of landed tables and
returns a DataFrame. They compose the operators; nothing is collected."""
