"""Jobs that build and maintain the medallion layers: Bronze (raw), Silver (cleaned) and Gold (features)."""
