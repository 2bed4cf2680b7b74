"""The master table: all requests and specimens, joined where they are linked."""
