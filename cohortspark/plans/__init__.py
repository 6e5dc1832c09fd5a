"""Query plans over a dataset directory and the end-to-end jobs built from them."""
