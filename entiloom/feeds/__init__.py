"""Feed definitions and built-in feeds. A feed pairs a source with a row-to-entity mapping."""
