"""The options that the broker sources hand to their connectors, which are not installed here."""

from types import SimpleNamespace

from candlewick.sources.brokers import read_kafka, read_kinesis


class RecordingReader:
    """Takes the calls of a stream reader and returns what it was told."""

    def __init__(self):
        self.told = {}

    def format(self, name):
        self.told["format"] = name
        return self

    def option(self, key, value):
        self.told[key] = value
        return self

    def load(self):
        return self.told


def test_kafka_options():
    told = read_kafka(SimpleNamespace(readStream=RecordingReader()), "broker:9092", "trades-raw", maxOffsetsPerTrigger="500")
    assert told == {"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "subscribe": "trades-raw",
                    "startingOffsets": "latest", "failOnDataLoss": "false", "maxOffsetsPerTrigger": "500"}
    told = read_kafka(SimpleNamespace(readStream=RecordingReader()), "b", "t", "earliest", fail_on_data_loss=True)
    assert (told["startingOffsets"], told["failOnDataLoss"]) == ("earliest", "true")


def test_kinesis_options():
    told = read_kinesis(SimpleNamespace(readStream=RecordingReader()), "trades", "eu-west-1", "TRIM_HORIZON", fetch_ms=250)
    assert told == {"format": "kinesis", "streamName": "trades", "kinesisRegion": "eu-west-1",
                    "endpointUrl": "https://kinesis.eu-west-1.amazonaws.com", "startingPosition": "TRIM_HORIZON",
                    "kinesis.executor.maxFetchTimeInMs": 250}
