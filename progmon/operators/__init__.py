"""DataFrame-to-DataFrame operators over the session fact table."""
