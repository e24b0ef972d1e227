"""Licence texts and the phrases that name a licence, as words in lower case.

Everything a document is searched for; other collections have the same form.
"""

from __future__ import annotations

#: Phrases that name a licence outright, with its label.
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

#: Short notices that name other licences.
NOTICES = (
    ("bsd", "bsd license"),
    ("bsl", "boost software license"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-nd", "cc by nd"),
    ("cc-by-sa", "cc by sa"),
    ("cc0", "cc0 1 0 universal"),
    ("epl", "eclipse public license"),
    ("isc", "isc license"),
    ("mpl", "mozilla public license"),
)

#: The wording of common licences, which often stands in texts without the licence's name.
TEXTS = (
    ("mit", """permission is hereby granted free of charge to any person obtaining a copy of this software and associated
    documentation files the software to deal in the software without restriction including without limitation the rights to use
    copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software
    is furnished to do so subject to the following conditions the above copyright notice and this permission notice shall be
    included in all copies or substantial portions of the software"""),
    ("apache", """you may not use this file except in compliance with the license you may obtain a copy of the license at http www
    apache org licenses license 2 0 unless required by applicable law or agreed to in writing software distributed under the
    license is distributed on an as is basis without warranties or conditions of any kind either express or implied"""),
    ("bsd", """redistribution and use in source and binary forms with or without modification are permitted provided that the
    following conditions are met redistributions of source code must retain the above copyright notice this list of conditions
    and the following disclaimer redistributions in binary form must reproduce the above copyright notice this list of conditions
    and the following disclaimer in the documentation and or other materials provided with the distribution"""),
    ("gpl", """this program is free software you can redistribute it and or modify it under the terms of the gnu general public
    license as published by the free software foundation either version 3 of the license or at your option any later version
    this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of
    merchantability or fitness for a particular purpose"""),
    ("isc", """permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
    provided that the above copyright notice and this permission notice appear in all copies"""),
)
