"""Line, CSV and fan-out sinks."""
