"""Persistent data layers and the restartable steps that update them."""
