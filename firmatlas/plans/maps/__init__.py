"""Jobs that build map viewer data: features, extents, popups and clusters."""
