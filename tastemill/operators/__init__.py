"""DataFrame transformations. All apps are processed together and isolated by ``appid``."""
