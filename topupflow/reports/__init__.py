"""Reports implemented as DataFrame transformations; they do not publish any output."""
