"""Impact of site performance on engagement, conversion and revenue."""
