"""Image classification on a folder of labelled images."""
