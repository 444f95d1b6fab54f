"""Record linkage: identify related records that have no common key."""
