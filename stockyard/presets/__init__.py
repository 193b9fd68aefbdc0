"""Company-specific configuration: schemas, keyword lists, rules and alert routes."""
