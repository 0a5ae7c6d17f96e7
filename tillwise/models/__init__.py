"""The modelling layer: the sales facts, staging views and revenue mart that reports build on."""
