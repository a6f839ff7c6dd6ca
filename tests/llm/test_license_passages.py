"""Licences are found by any of their characteristic passages."""

import pytest

from cabflow.llm.licenses import Index


@pytest.mark.parametrize(
    "label, text",
    [
        ("mit", "FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE"
         " LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY"),
        ("bsd", 'PROVIDED "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF'
         " MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."),
        ("unlicense", "This is free and unencumbered software released into the public domain."),
        ("zlib", "In no event will the authors be held liable for any damages arising from the use of this software."),
        ("boost", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software"
         " and accompanying documentation covered by this license"),
        ("bsd", "Copyright (c) 2001, A. Author. All rights reserved.\n\nRedistribution and use in source and binary forms, with or"
         " without modification, are permitted provided that the following conditions are met:"),
        ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
        ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
        ("cc-by-nc-sa", "licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 3.0 licence"),
        ("epl", "made available under the terms of the Eclipse Public License v2.0"),
    ],
)
def test_a_single_passage_names_its_licence_alone(label, text):
    assert Index({}, 1000).scan(text)["labels"] == [label]


def test_a_reserved_right_is_no_licence():
    assert Index({}, 1000).scan("(c) 2020 The Daily Example. All rights reserved.")["labels"] == []
